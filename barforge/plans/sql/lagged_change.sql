WITH @as_of@, @macro_obs@
SELECT "Date", CAST("AttributeID" AS INTEGER) AS "AttributeID", CAST("Horizon" AS INTEGER) AS "Horizon",
       "Value"
FROM changes
