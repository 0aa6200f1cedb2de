SELECT reference, account_id, status, business_date FROM pos_orders WHERE business_date = '2024-04-07'
