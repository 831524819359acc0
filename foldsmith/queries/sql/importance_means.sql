SELECT dataset, learner, feature, n_values, importance_mean FROM (${feature_means}) WHERE complete
