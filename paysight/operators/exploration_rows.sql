SELECT category, amt, is_fraud, CAST(hour(trans_date_trans_time) AS INTEGER) AS hour_of_day FROM card_transactions
