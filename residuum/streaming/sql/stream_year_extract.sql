-- However the sales arrive, the stream ends up with the batch extract.
{extract_year}
