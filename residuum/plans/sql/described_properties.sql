WITH coded AS ({roll})
{described_codes}
