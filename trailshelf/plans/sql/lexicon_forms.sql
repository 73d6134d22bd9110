-- Every word form with its base forms.
WITH ${forms}
FROM forms
