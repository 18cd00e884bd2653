"""lodestone: pattern mining on Spark DataFrames.

Sparse matrix products, frequent itemsets (Apriori, SON, FP-growth),
MinHash-LSH similarity search, UV and ALS matrix factorization, TF-IDF
vectors, cosine k-means and centroid-linkage clustering, plus the readers,
writers and streaming jobs around them.  Every operator takes and returns
DataFrames and runs as ordinary Spark jobs.
"""

__version__ = "0.1.0"
