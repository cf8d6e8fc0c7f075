SELECT * FROM (VALUES
  (1, 'idx', 'int'), (2, 'trans_date_trans_time', 'timestamp_ntz'), (3, 'cc_num', 'bigint'),
  (4, 'merchant', 'string'), (5, 'category', 'string'), (6, 'amt', 'decimal(10,2)'), (7, 'first', 'string'),
  (8, 'last', 'string'), (9, 'gender', 'string'), (10, 'street', 'string'), (11, 'city', 'string'),
  (12, 'state', 'string'), (13, 'zip', 'string'), (14, 'lat', 'decimal(9,6)'), (15, 'long', 'decimal(9,6)'),
  (16, 'city_pop', 'int'), (17, 'job', 'string'), (18, 'dob', 'date'), (19, 'trans_num', 'string'),
  (20, 'unix_time', 'bigint'), (21, 'merch_lat', 'decimal(9,6)'), (22, 'merch_long', 'decimal(9,6)'),
  (23, 'is_fraud', 'boolean')) AS t(ordinal, column_name, data_type)
