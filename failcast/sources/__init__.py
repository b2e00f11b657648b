"""Table and file-tree sources, and stage-output sinks."""
