WITH coded AS (
    SELECT home.*, logerror, transactiondate
    FROM ({roll}) home JOIN ({sales}) USING (parcelid)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND year(transactiondate) = 2017
    QUALIFY row_number() OVER (
        PARTITION BY parcelid ORDER BY transactiondate, id, logerror NULLS LAST
    ) = 1
)
{described_codes}
