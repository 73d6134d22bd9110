-- The density of each labelled trail.
WITH ${labelled_scores}
SELECT label_id, density FROM trails
