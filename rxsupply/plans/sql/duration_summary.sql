WITH d AS (SELECT date_diff('day', CASE WHEN regexp_full_match(initial_posting_date, '[0-9]{8}') THEN CAST(try_strptime(initial_posting_date, '%Y%m%d') AS DATE) WHEN regexp_full_match(initial_posting_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(initial_posting_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(update_date, '[0-9]{8}') THEN CAST(try_strptime(update_date, '%Y%m%d') AS DATE) WHEN regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(update_date, '%m/%d/%Y') AS DATE) END) AS days FROM notebook_join)
SELECT count(days) AS count, avg(days) AS mean, stddev_samp(days) AS std, CAST(min(days) AS DOUBLE) AS min,
       quantile_cont(days, 0.25) AS p25, quantile_cont(days, 0.5) AS p50, quantile_cont(days, 0.75) AS p75,
       CAST(max(days) AS DOUBLE) AS max
FROM d WHERE days IS NOT NULL
