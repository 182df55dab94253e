WITH p AS (SELECT page_no, CAST(body AS JSON) AS doc FROM drug_label_pages),
res AS (
    SELECT page_no, rpos, json_extract(doc, '$.results[' || rpos || ']') AS res
    FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(doc, '$.results'), 0) AS BIGINT))) AS rpos FROM p)
),
cand AS (
    SELECT lower(trim(json_extract_string(res, '$.products[' || ppos || '].brand_name'), ' ')) AS name,
           NULLIF(json_extract_string(res, '$.products[' || ppos || '].brand_name'), '') AS brand,
           json_extract_string(res, '$.openfda.manufacturer_name[0]') AS manufacturer,
           json_extract_string(res, '$.openfda.pharm_class_epc[0]') AS pharm_class, page_no, rpos, ppos
    FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(res, '$.products'), 0) AS BIGINT))) AS ppos FROM res)
),
label AS (
    SELECT * FROM cand WHERE brand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY page_no, rpos, ppos) = 1
),
makers AS (
    SELECT pharm_class, manufacturer, count(DISTINCT lower(trim(drug_name, ' '))) AS brands,
           CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
    FROM clean_pharma_sales LEFT JOIN label ON name = lower(trim(drug_name, ' '))
    GROUP BY ALL
)
SELECT *, CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY pharm_class) AS DOUBLE), 0) AS class_share,
       CAST(rank() OVER (PARTITION BY pharm_class ORDER BY revenue DESC) AS INTEGER) AS class_rank
FROM makers
