"""Landing-zone readers, JDBC and the lake's table layout."""
