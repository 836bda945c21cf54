-- The raw order lines, with whether each exclusion applies.
SELECT *,
       try_cast(valuation_class AS DOUBLE) AS class_number,
       coalesce(class_number IN (7800, 7900, 5008), false) AS excluded_class,
       coalesce(nis_line IN ('Compensation Business Delivery', 'Compensation Business Enablement'), false) AS excluded_nis
FROM po_lines
