SELECT min(record_no) AS first_record_no, count(*) AS copies, package_ndc, company_name, initial_posting_date
FROM shortage_notices GROUP BY package_ndc, generic_name, company_name, status, presentation, therapeutic_category, initial_posting_date, update_date, contact_info, availability, shortage_reason, update_type, discontinued_date, change_date, resolved_note, dosage_form HAVING count(*) >= 2
