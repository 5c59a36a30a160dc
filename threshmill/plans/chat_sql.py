"""DuckDB equivalents of the validation and rendering jobs in `threshmill.plans.chat`."""

_LATEST_MESSAGES = """
    SELECT * FROM chat_turns
    QUALIFY row_number() OVER (PARTITION BY conv_id, turn ORDER BY message_id DESC) = 1"""

CONVERSATION_FLAGS = f"""
    SELECT conv_id, len(turns) AS n_turns, turns <> range(len(turns)) AS has_gap,
           len(exchange) = 0 OR exchange <> [if(i % 2 = 0, 'user', 'assistant')
                                             FOR i IN range(len(exchange))] AS bad_role_order,
           roles[-1] = 'user' AS unanswered,
           NOT (has_gap OR bad_role_order OR unanswered) AS is_valid
    FROM (SELECT conv_id, list(turn ORDER BY turn) AS turns,
                 list(coalesce(role, '') ORDER BY turn) AS roles,
                 if(roles[1] = 'system', roles[2:], roles) AS exchange
          FROM ({_LATEST_MESSAGES}) GROUP BY conv_id)"""

RENDERED_CONVERSATIONS = f"""
    SELECT conv_id, list(struct_pack(role, text) ORDER BY turn) AS messages,
           string_agg(concat('<|', role, '|>', chr(10), text, chr(10)), '' ORDER BY turn)
               AS rendered
    FROM ({_LATEST_MESSAGES})
    GROUP BY conv_id"""
