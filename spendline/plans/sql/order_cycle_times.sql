SELECT
    ebeln,
    first_day - bedat AS to_first_receipt,
    final_day - bedat AS to_last_receipt,
    billed - bedat AS to_first_invoice,
    billed - first_day AS receipt_to_invoice,
    len([day FOR day IN generate_series(bedat + 1, first_day, INTERVAL 1 DAY) IF isodow(day) <= 5]) AS working_days
FROM ekko
LEFT JOIN (SELECT ebeln, min(budat) AS first_day, max(budat) AS final_day FROM mseg GROUP BY ebeln) USING (ebeln)
LEFT JOIN (SELECT ebeln, min(bldat) AS billed FROM rbkp GROUP BY ebeln) USING (ebeln)
