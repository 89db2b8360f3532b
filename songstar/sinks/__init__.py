"""Writers: files, and table loads with the semantics the star loads need."""
