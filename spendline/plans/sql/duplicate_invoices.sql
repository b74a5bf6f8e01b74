WITH invoices AS (
    SELECT DISTINCT
        belnr, gjahr, lifnr, upper(regexp_replace(xblnr, '[^A-Za-z0-9]', '', 'g')) AS ref_key,
        rbkp.netwr, rbkp.entered_at
    FROM rbkp JOIN ekko USING (ebeln)
    WHERE lifnr IS NOT NULL AND rbkp.netwr IS NOT NULL AND ref_key <> ''
)
SELECT
    belnr, gjahr, lifnr, ref_key, netwr,
    first_value(belnr) OVER same_bill AS original_belnr,
    first_value(gjahr) OVER same_bill AS original_gjahr
FROM invoices
WINDOW same_bill AS (PARTITION BY lifnr, ref_key, netwr ORDER BY entered_at, gjahr, belnr)
QUALIFY row_number() OVER same_bill > 1
