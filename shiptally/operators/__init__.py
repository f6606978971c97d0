"""DataFrame operators that Spark lacks, designed to stay parallel under key skew."""
