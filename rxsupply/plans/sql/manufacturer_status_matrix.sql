WITH top AS (SELECT company_name, count(*) AS c FROM notebook_join WHERE company_name IS NOT NULL
                 GROUP BY company_name ORDER BY c DESC, company_name LIMIT 10),
r AS (SELECT j.company_name, j.status FROM notebook_join j JOIN top ON j.company_name = top.company_name),
st AS (SELECT DISTINCT status FROM r WHERE status IS NOT NULL),
cnt AS (SELECT company_name, status, count(*) AS n FROM r WHERE status IS NOT NULL GROUP BY company_name, status)
SELECT top.company_name, st.status, coalesce(cnt.n, 0) AS row_count
FROM top CROSS JOIN st LEFT JOIN cnt ON cnt.company_name = top.company_name AND cnt.status = st.status
