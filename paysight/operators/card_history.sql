WITH card AS (SELECT cc_num FROM card_transactions GROUP BY cc_num ORDER BY count(*) DESC, cc_num ASC LIMIT 1),
p AS (SELECT t.cc_num, trans_date_trans_time, trans_num, amt, is_fraud,
             lag(amt) OVER (PARTITION BY t.cc_num ORDER BY trans_date_trans_time ASC NULLS LAST, trans_num ASC, amt ASC NULLS LAST, is_fraud ASC NULLS LAST) AS prev_amt
      FROM card_transactions t JOIN card USING (cc_num))
SELECT cc_num, trans_date_trans_time, amt, prev_amt FROM p ORDER BY trans_date_trans_time ASC NULLS LAST, trans_num ASC, amt ASC NULLS LAST, is_fraud ASC NULLS LAST LIMIT 20
