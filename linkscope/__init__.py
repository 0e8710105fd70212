"""Link and anchor-text analytics over web-crawl WAT archives, on Spark."""
