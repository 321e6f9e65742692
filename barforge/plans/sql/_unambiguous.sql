unambiguous AS (
    SELECT any_value("ID") AS "ID", any_value(ticker) AS ticker, any_value(source) AS source
    FROM universe GROUP BY universe."ID" HAVING count(*) = 1
)
