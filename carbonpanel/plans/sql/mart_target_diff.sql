-- The keys at which the marts of the landed CO2 table and of the new download differ.
WITH counted AS MATERIALIZED (
    SELECT mart, country_code, reference_year, content,
           count(*) FILTER (in_prod) AS prod, count(*) FILTER (NOT in_prod) AS dev
    FROM (
        SELECT *, true AS in_prod FROM $mart_rows
        UNION ALL
        SELECT *, false FROM (WITH co2_raw AS MATERIALIZED $co2_full_refresh FROM $mart_rows)
    )
    GROUP BY ALL
), keys AS (
    SELECT mart, country_code, reference_year,
           sum(prod)::BIGINT AS prod_rows, sum(dev)::BIGINT AS dev_rows,
           sum(prod - least(prod, dev))::BIGINT AS prod_only,
           sum(dev - least(prod, dev))::BIGINT AS dev_only
    FROM counted
    GROUP BY ALL
), uneven AS (
    SELECT mart, country_code, reference_year, name
    FROM (SELECT * EXCLUDE (content), unnest(map_keys(content)) AS name,
                 unnest(map_values(content)) AS value
          FROM counted)
    WHERE name != 'updated_at'
    GROUP BY mart, country_code, reference_year, name, value
    HAVING sum(prod) != sum(dev)
)
SELECT mart, country_code, reference_year,
       CASE WHEN prod_rows = 0 THEN 'added' WHEN dev_rows = 0 THEN 'removed' ELSE 'changed' END
           AS change_kind,
       prod_rows, dev_rows, prod_only, dev_only,
       if(change_kind = 'changed', ifnull(names, ''), NULL) AS changed_columns
FROM keys
LEFT JOIN (
    SELECT mart, country_code, reference_year, string_agg(DISTINCT name, ',' ORDER BY name) AS names
    FROM uneven
    GROUP BY ALL
) USING (mart, country_code, reference_year)
WHERE prod_only + dev_only > 0
