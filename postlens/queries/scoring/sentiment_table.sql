SELECT row_no, company, id, Sentimiento, Polaridad FROM all_sentiments
