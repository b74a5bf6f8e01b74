SELECT lifnr, name, regexp_extract(name, '[^\p{Z}\t-\r\x{85}]+') AS vendor_short_name FROM lfa1
