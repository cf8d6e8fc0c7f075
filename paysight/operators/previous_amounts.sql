SELECT cc_num, trans_date_trans_time, amt, is_fraud,
       lag(amt) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time ASC NULLS LAST, trans_num ASC, amt ASC NULLS LAST, is_fraud ASC NULLS LAST) AS prev_amt
FROM card_transactions
