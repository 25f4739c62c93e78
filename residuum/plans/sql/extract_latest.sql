WITH coded AS (
    SELECT home.*, logerror, transactiondate
    FROM ({roll}) home JOIN ({latest_sales}) USING (parcelid)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
{described_codes}
