-- The `counted_values` of the parameters with an explicit rule, with that rule's `audit` and verdict.
WITH prepared AS (
    SELECT *, trim(text, e' \t\r\n') AS bare,
           CASE WHEN NOT json_valid(text) THEN NULL
                WHEN json_type(text) = 'ARRAY' THEN json_extract(text, '$[*]') END AS items
    FROM {{counted_values}}
), checked AS (
    SELECT *, CASE
        WHEN column_name = 'chapter' THEN ('ranges', number BETWEEN 1 AND 118)
        WHEN column_name = 'counter_per_session_game_side' THEN ('ranges', number BETWEEN 1 AND 100000)
        WHEN column_name = 'delta_credits' THEN ('ranges', number BETWEEN -400 AND 0)
        WHEN column_name = 'bubble_cost' THEN ('ranges', number BETWEEN 0 AND 100000)
        WHEN column_name = 'task_cycle' THEN ('ranges', number BETWEEN 1 AND 100)
        WHEN column_name = 'race_board_level' THEN ('ranges', number BETWEEN 1 AND 10)
        WHEN column_name IN ('metapoint_balance', 'price_usd', 'price_original', 'revenue') THEN ('ranges', number >= 0)
        WHEN column_name = 'live_ops_id' THEN ('ranges', number >= 0 AND number = floor(number))
        WHEN column_name = 'goal_item_id_1' THEN ('ranges', number BETWEEN 0 AND 100000 AND number = floor(number))

        WHEN column_name = 'mp_os'
            THEN ('sets', bare IN ('Android', 'iOS', 'MacOSX', 'Windows', 'Linux', 'WebGL', 'Apple'))
        WHEN column_name = 'payment_platform' THEN ('sets', bare IN ('apple', 'stash', 'googleplay'))
        WHEN column_name = 'currency'
            THEN ('sets', bare IN ('USD', 'GBP', 'EUR', 'CAD', 'BRL', 'INR', 'AUD', 'JPY', 'UAH', 'ILS'))
        WHEN column_name = 'mp_country_code'
            THEN ('sets', bare SIMILAR TO '[A-Za-z]{2}' AND upper(bare) IN {{country_codes}})
        WHEN column_name IN ('is_turbo_tip_jar', 'end_of_content') THEN ('sets', number IN (0, 1))
        WHEN column_name = 'mode_status' THEN ('sets', number IN (0, 1, 2))
        WHEN column_name = 'server_segments' THEN ('sets', text || ',' SIMILAR TO '(\s*(new|payer|lapsed|tester)\s*,)+')

        WHEN column_name = 'distinct_id' THEN ('formats', length(text) = 24)
        WHEN column_name = 'device_id' THEN ('formats', length(text) IN (32, 36))
        WHEN column_name = 'purchase_id' THEN ('formats', text SIMILAR TO '[\w.-]{5,}')
        WHEN column_name = 'checkout_id' THEN ('formats', text SIMILAR TO '[\w.-]+')
        WHEN column_name = 'google_order_number' THEN ('formats', text SIMILAR TO '[[:alnum:].-]+')
        WHEN column_name = 'version_hash' THEN ('formats', text SIMILAR TO '[0-9a-f]{32}')
        WHEN column_name = 'purchase_funnel_id'
            THEN ('formats', text SIMILAR TO '[[:xdigit:]]{8}-([[:xdigit:]]{4}-){3}[[:xdigit:]]{12}')
        WHEN column_name = 'mp_os_version'
            THEN ('formats', bare SIMILAR TO '\d+\.\d+(\.\d+)?' OR bare LIKE 'Android OS %' OR bare LIKE 'Mac OS X %')
        WHEN column_name = 'screen_name' THEN ('formats', bare <> '')

        WHEN column_name = 'active_segments' THEN ('json', len(items) = len(list_filter(items, lambda x:
            json_type(x, '$.config_id') LIKE '%INT' AND json_type(x, '$.liveops_id') LIKE '%INT'
            AND json_type(x, '$.config_segment') = 'VARCHAR' AND json_type(x, '$.config_type') = 'VARCHAR'
            AND json_type(x, '$.liveops_segment') = 'VARCHAR')))
        WHEN column_name = 'reward_center' THEN ('json', len(items) = len(list_filter(items, lambda x:
            json_type(x) SIMILAR TO '.*INT|DOUBLE' AND TRY_CAST(x AS DOUBLE) > 0 AND TRY_CAST(x AS DOUBLE) % 1 = 0)))
        WHEN column_name = 'click_on_screen' THEN ('json', len(items) = len(list_filter(items, lambda x: CASE
            WHEN json_exists(x, '$.tap_count') THEN json_type(x, '$.tap_count') LIKE '%INT'
            WHEN list_has_all(json_keys(x), ['target_path', 'timestamp', 'x', 'y'])
                THEN array_to_string(json_type(x, ['$.target_path', '$.timestamp', '$.x', '$.y']), ' ')
                     SIMILAR TO 'VARCHAR( U?BIGINT| DOUBLE){3}'
            ELSE json_type(x, '$.threshold') SIMILAR TO '.*INT|DOUBLE' END)))
        WHEN column_name = 'presented_offers_string' THEN ('json', len(items) = len(list_filter(items, lambda x:
            json_type(x, '$.sku') = 'VARCHAR' AND (x ->> '$.sku') SIMILAR TO '[\w.]+'
            AND (json_type(x, '$.original_price') = 'NULL'
                 OR (x ->> '$.original_price') SIMILAR TO '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND (json_type(x, '$.currency') = 'NULL' OR (x ->> '$.currency') IN ('USD', 'GBP', 'EUR'))
            AND (x ->> '$.type') IN ('Paid', 'Free'))))

        WHEN column_name = 'stickers_state' THEN ('packed', bare SIMILAR TO '\d+/\d+'
            AND TRY_CAST(split_part(bare, '/', 2) AS HUGEINT)
                >= greatest(TRY_CAST(split_part(bare, '/', 1) AS HUGEINT), 1))
        WHEN column_name = 'received_stickers_list' THEN ('packed', len(items) = len(list_filter(items, lambda x:
            (x ->> '$') SIMILAR TO '\s*slot_\d+\s*:\s*\d*[1-9]\d*\s*,\s*\d+\s*,(\s*regular\s*,)?\s*(True|False)\s*')))
        WHEN column_name = 'pack_rarities_weights' THEN ('packed', len(items) = len(list_filter(items, lambda x:
            (x ->> '$') SIMILAR TO '\s*slot_[^:]*:\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'
            AND regexp_matches(x ->> '$', '_rarity_|_missing_probability')
            AND TRY_CAST(split_part(x ->> '$', ':', 2) AS DOUBLE) BETWEEN 0 AND 1)))
        END::STRUCT(audit VARCHAR, passes BOOLEAN) AS verdict
    FROM prepared
)
SELECT * EXCLUDE (bare, items, verdict), verdict.audit AS audit,
       value IS NULL OR coalesce(verdict.passes, false) AS is_valid
FROM checked
