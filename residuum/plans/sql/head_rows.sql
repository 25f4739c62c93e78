SELECT row_number() OVER (ORDER BY id)::INT AS position, * FROM ({roll}) QUALIFY position <= 5
