SELECT *, regexp_extract(coalesce(name, lifnr), '[^\p{Z}\t-\r\x{85}]+') AS vendor_short_name FROM lfa1
