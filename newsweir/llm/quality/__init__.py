"""Document quality scoring with two co-trained views: text content and page metadata."""
