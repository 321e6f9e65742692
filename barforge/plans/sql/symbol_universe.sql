WITH @universe@
SELECT "ID", ticker, "Desc", source FROM universe
