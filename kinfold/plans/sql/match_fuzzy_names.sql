-- uses: similar_customers
FROM similar_customers WHERE least(first_similarity, last_similarity) >= 0.8
