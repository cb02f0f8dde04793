"""Readers and writers. Every path is a Hadoop URI: a local directory, HDFS or an object store."""
