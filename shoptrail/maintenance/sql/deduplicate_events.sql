-- Each different event with its number of copies.
SELECT *, count(*) AS copies FROM shop_events GROUP BY ALL
