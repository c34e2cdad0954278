"""Stand-alone line-processing scripts that jobs run through ``RDD.pipe``."""
