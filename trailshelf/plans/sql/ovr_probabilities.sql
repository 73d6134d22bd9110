-- The probability of each labelled trail and class.
WITH ${labelled_scores}
SELECT label_id, scores.class_idx, p AS probability FROM trails JOIN scores USING (text_no)
