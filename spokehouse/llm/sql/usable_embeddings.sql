SELECT vec_id, label, embedding::DOUBLE[] AS vector
FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
  AND len(list_filter(embedding, lambda x: x <> 0)) > 0
