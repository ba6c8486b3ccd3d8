"""DataFrame operators missing from Spark, and skew-resistant alternatives to built-in ones."""
