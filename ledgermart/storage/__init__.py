"""Storage layer: working folders, stages, restartable tables and the warehouse."""
