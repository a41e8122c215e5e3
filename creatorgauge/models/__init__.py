"""Jobs that train Spark MLlib models. Each returns its predictions as a DataFrame."""
