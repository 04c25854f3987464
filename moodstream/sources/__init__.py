"""Sources: broker topics and their archive, subscriptions, scored feeds, table folders."""
