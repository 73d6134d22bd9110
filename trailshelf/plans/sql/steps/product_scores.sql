-- products: every product text with its best class under the default model.
inputs AS (SELECT product_text AS text FROM product_texts),
chosen_models AS (SELECT 'current' AS model_name),
${scores},
products AS (FROM product_texts JOIN best ON text = coalesce(product_text, ''))
