-- The known features of each labelled trail.
WITH ${labelled_scores}
SELECT label_id, feature, occurrences FROM trails JOIN vectors USING (text_no)
