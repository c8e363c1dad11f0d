SELECT crawl_id, page_no, tail_id FROM page_stalls WHERE stalled
