-- Uses: export_rows
SELECT order_ref, branch_id, branch_name, exc_vat_price, business_date_text AS business_date FROM export_rows
