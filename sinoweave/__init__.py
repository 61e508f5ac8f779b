"""sinoweave: Chinese text analytics and machine learning on Spark DataFrames.

The package prepares corpora (width folding, lexicon segmentation, stop-word
removal), trains and queries word embeddings, builds and queries a category
dictionary with an exact tier and a Bloom-filter tier, fits and evaluates
regression, classification, clustering and topic models, and exposes SQL and
user-function access to JSON, LIBSVM and dense-vector text inputs.

Layout:
    sources/    readers that turn raw lines into typed DataFrames
    functions/  column expressions (width folding, blank tests, SQL functions)
    operators/  DataFrame-in, DataFrame-out building blocks
    plans/      whole jobs over a folder of tables, one function per job
    streaming/  Structured Streaming forms of the corpus and lookup jobs
"""

__version__ = "0.1.0"
