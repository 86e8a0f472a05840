"""Column expressions shared by the jobs."""

from gavel.functions.cleaning import (
    BID_EPSILON,
    LOCATION_LABEL,
    absolute_url,
    badge_auctioneer,
    badge_state,
    bid_changed,
    clean_description,
    clean_image_list,
    is_blank,
    location_from_description,
    loose_double,
    loose_flag,
    normalize_text,
    numeric_id,
    parse_bid,
    parse_countdown,
    storage_images,
    trim_unicode,
    truncate_to_second,
    url_param,
)
