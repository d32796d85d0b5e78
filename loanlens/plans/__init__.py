"""Jobs that store results: the layered build of the marts, the
publish-after-write table store and the current-state application merge."""
