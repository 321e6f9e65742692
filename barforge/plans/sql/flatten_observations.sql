WITH @as_of@, @macro_obs@
SELECT series_id, date, value FROM flat
