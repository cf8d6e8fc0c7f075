SELECT * FROM card_transactions WHERE is_fraud
