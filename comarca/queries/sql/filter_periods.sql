SELECT * FROM income_rows WHERE periodo IN (2019, 2020)
