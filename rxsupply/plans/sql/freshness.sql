SELECT 'latest_update_date' AS metric, max(update_date_dt) AS most_recent_update FROM shortages_with_ndc
