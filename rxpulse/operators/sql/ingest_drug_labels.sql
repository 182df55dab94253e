WITH p AS (SELECT page_no, CAST(body AS JSON) AS doc FROM drug_label_pages),
r AS (
    SELECT page_no, doc, unnest(range(CAST(COALESCE(json_array_length(doc, '$.results'), 0) AS BIGINT))) AS rpos FROM p
),
res AS (SELECT page_no, rpos, json_extract(doc, '$.results[' || rpos || ']') AS res FROM r),
pr AS (
    SELECT page_no, rpos, res,
           unnest(CASE WHEN COALESCE(json_array_length(res, '$.products'), 0) > 0
                       THEN range(CAST(json_array_length(res, '$.products') AS BIGINT)) ELSE [-1] END) AS ppos
    FROM res
),
prod AS (
    SELECT page_no, rpos, ppos, res,
           CASE WHEN ppos >= 0 THEN json_extract(res, '$.products[' || ppos || ']') END AS prd
    FROM pr
),
cand AS (
    SELECT NULLIF(json_extract_string(prd, '$.brand_name'), '') AS brand_name,
           json_extract_string(res, '$.openfda.generic_name[0]') AS generic_name,
           json_extract_string(res, '$.openfda.manufacturer_name[0]') AS manufacturer,
           json_extract_string(prd, '$.dosage_form') AS product_type,
           CASE WHEN json_type(prd, '$.route') IS NULL THEN ''
                WHEN json_type(prd, '$.route') = 'ARRAY' THEN json_extract_string(prd, '$.route[0]')
                ELSE json_extract_string(prd, '$.route') END AS route,
           json_extract_string(res, '$.openfda.pharm_class_epc[0]') AS pharm_class,
           page_no, rpos, ppos
    FROM prod
)
SELECT brand_name, generic_name, manufacturer, product_type, route, pharm_class
FROM cand
WHERE brand_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY brand_name ORDER BY page_no, rpos, ppos) = 1
