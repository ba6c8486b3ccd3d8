"""Read and publish the shop's tables on any file system that Spark supports."""
