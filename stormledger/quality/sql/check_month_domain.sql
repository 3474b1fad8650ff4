-- uses: monthly_seasonality
SELECT * FROM monthly_seasonality WHERE month_number < 1 OR month_number > 12
