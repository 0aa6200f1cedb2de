SELECT reference, account_id, status, business_date FROM pos_orders WHERE reference > 0
