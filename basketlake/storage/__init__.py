"""Table storage layer. Paths may be any Hadoop file system URI; stored files are immutable."""
