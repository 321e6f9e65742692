WITH @clean_bars@, @readjusted@,
events AS (
    SELECT *, CASE WHEN "Splits" > 0 AND isfinite("Splits") THEN "Splits" ELSE 1 END AS split,
           CASE WHEN "Dividends" > 0 AND isfinite("Dividends") THEN "Dividends" END / last_value(
               CASE WHEN "Close" > 0 AND isfinite("Close") THEN "Close" END IGNORE NULLS) OVER (
               PARTITION BY "Symbol" ORDER BY "Date" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS paid
    FROM readjusted
),
undone AS (
    SELECT *, coalesce(product(split) OVER later, 1) AS split_factor, 1 + coalesce(sum(paid) OVER later, 0) AS dividend_factor
    FROM events WINDOW later AS (PARTITION BY "Symbol" ORDER BY "Date" ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT "Symbol", "Date", "Open" * split_factor * dividend_factor AS "Open", "High" * split_factor * dividend_factor AS "High",
       "Low" * split_factor * dividend_factor AS "Low", "Close" * split_factor * dividend_factor AS "Close", split_factor, dividend_factor
FROM undone
