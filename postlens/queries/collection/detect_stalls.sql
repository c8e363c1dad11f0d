SELECT crawl_id, page_no, last_id, tail_id, stalled FROM page_stalls
