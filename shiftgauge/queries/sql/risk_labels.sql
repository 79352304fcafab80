SELECT agent_id, date_id, channel_id, risk_label FROM labelled_facts
