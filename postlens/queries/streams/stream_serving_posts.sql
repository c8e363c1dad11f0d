FROM served_pages
