-- Each area's peak permit year(s), 2020 ignored.
WITH rows AS (
  SELECT DISTINCT * FROM housing_permits WHERE new_housing_units_permitted IS NOT NULL AND year <> 2020
)
SELECT cbsa, year, new_housing_units_permitted AS permits FROM rows
QUALIFY new_housing_units_permitted = max(new_housing_units_permitted) OVER (PARTITION BY cbsa)
