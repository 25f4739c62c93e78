-- Every sale with a valuation error, once per listing of its parcel.
SELECT *, {county_name} AS county
FROM ({sales}) JOIN ({roll}) USING (parcelid)
WHERE logerror IS NOT NULL
