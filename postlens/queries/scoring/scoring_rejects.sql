SELECT row_no, company, id, 'the classifier did not give three finite scores' AS error
FROM model_outputs ANTI JOIN usable_scores USING (row_no)
