WITH invoices AS (
    SELECT DISTINCT belnr, gjahr, lifnr, nullif(left(ltrim(rbkp.netwr::VARCHAR, '-0.'), 1), '') AS first_digit
    FROM rbkp JOIN ekko USING (ebeln)
    WHERE rbkp.netwr IS NOT NULL AND lifnr IS NOT NULL
), digits AS (
    SELECT
        lifnr, digit, count(first_digit) AS n_invoices,
        nullif(n_invoices, 0) * log10(1 + 1 / digit) AS expected,
        count(*) FILTER (first_digit = digit::VARCHAR) - expected AS excess
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM invoices)
    GROUP BY lifnr, digit
)
SELECT
    lifnr, n_invoices, sum(excess * excess / expected) AS chi_square,
    arg_max(digit, excess) AS favoured_digit, n_invoices >= 100 AS enough_invoices
FROM digits
GROUP BY lifnr, n_invoices
