SELECT * FROM card_transactions WHERE amt IS NOT NULL AND amt < 2000
